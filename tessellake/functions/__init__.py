"""Column-level helpers and scalar distribution tails."""
