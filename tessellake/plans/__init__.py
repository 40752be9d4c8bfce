"""The jobs: each public function takes (spark, root) and returns a DataFrame."""
