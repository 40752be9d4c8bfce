"""Reference SQL (DuckDB dialect) for the swimming jobs."""

_ALIASES = """
(SELECT * FROM (VALUES ('FR', 'France'), ('FRA', 'France'), ('US', 'United States'), ('USA', 'United States'),
  ('GB', 'United Kingdom'), ('GBR', 'United Kingdom'), ('UK', 'United Kingdom'), ('DE', 'Germany'),
  ('DEU', 'Germany'), ('GER', 'Germany'), ('ES', 'Spain'), ('ESP', 'Spain'), ('IT', 'Italy'), ('ITA', 'Italy'),
  ('JP', 'Japan'), ('JPN', 'Japan'), ('CN', 'China'), ('CHN', 'China'), ('AU', 'Australia'), ('AUS', 'Australia'),
  ('CA', 'Canada'), ('CAN', 'Canada'), ('BR', 'Brazil'), ('BRA', 'Brazil'), ('RU', 'Russia'), ('RUS', 'Russia'))
  AS a(code, country))
"""

CLEAN = rf"""
WITH k AS (
  SELECT r.*, coalesce(a.country, r.pays) AS country_name,
    trim(array_to_string(list_transform(string_split(lower(nom), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')) AS nom_clean,
    CASE WHEN contains(date_competition, '/') THEN
           CASE WHEN regexp_full_match(date_competition, '\d{{2}}/\d{{2}}/\d{{4}}')
                THEN try_strptime(date_competition, '%d/%m/%Y')::DATE END
         ELSE CASE WHEN regexp_full_match(date_competition, '\d{{4}}-\d{{2}}-\d{{2}}')
                   THEN try_strptime(date_competition, '%Y-%m-%d')::DATE END END AS d
  FROM race_results r LEFT JOIN {_ALIASES} a ON r.pays = a.code
  WHERE temps_secondes IS NOT NULL AND temps_secondes > 0 AND temps_secondes <= 300 AND nom IS NOT NULL
    AND nom <> '' AND age BETWEEN 10 AND 80 AND categorie_age IS NOT NULL
)
SELECT athlete_id, competition_id, nom_clean AS nom, country_name AS pays, categorie_age, epreuve, nage,
  d AS date_competition, age, temps_secondes
FROM k
QUALIFY row_number() OVER (PARTITION BY athlete_id, epreuve, nage, d ORDER BY temps_secondes, competition_id) = 1
"""

RACE_RESULTS_CLEAN = CLEAN

RACE_PODIUM = f"""
SELECT competition_id, epreuve, nage, athlete_id, temps_secondes,
  CAST(row_number() OVER w AS INTEGER) AS position, temps_secondes - first(temps_secondes) OVER w AS gap_to_first,
  row_number() OVER w <= 3 AS is_podium
FROM ({CLEAN}) WINDOW w AS (PARTITION BY competition_id, epreuve, nage ORDER BY temps_secondes, athlete_id)
"""

RACE_PROGRESSION = f"""
WITH s AS (
  SELECT athlete_id, epreuve, nage, competition_id, date_competition, temps_secondes,
    lag(temps_secondes) OVER w AS previous_time,
    min(temps_secondes) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS personal_best
  FROM ({CLEAN})
  WINDOW w AS (PARTITION BY athlete_id, epreuve, nage ORDER BY date_competition NULLS FIRST, competition_id)
)
SELECT athlete_id, epreuve, nage, competition_id, date_competition, temps_secondes, previous_time,
  previous_time - temps_secondes AS improvement_s, (previous_time - temps_secondes) / previous_time * 100 AS improvement_pct,
  personal_best, temps_secondes = personal_best AS is_record
FROM s
"""

CATEGORY_STANDING = f"""
SELECT athlete_id, categorie_age, epreuve, nage, date_competition, temps_secondes,
  avg(temps_secondes) OVER g AS category_mean, temps_secondes - avg(temps_secondes) OVER g AS gap_to_mean,
  CAST(row_number() OVER w AS INTEGER) AS category_rank, CAST(ntile(4) OVER w AS INTEGER) AS quartile,
  count(*) OVER g AS group_size, row_number() OVER w <= 0.1 * count(*) OVER g AS top_10_pct
FROM ({CLEAN})
WINDOW g AS (PARTITION BY categorie_age, epreuve, nage),
       w AS (PARTITION BY categorie_age, epreuve, nage ORDER BY temps_secondes, athlete_id, date_competition)
"""

COUNTRY_EVENT_BESTS = f"""
SELECT athlete_id, pays, epreuve, nage, date_competition, temps_secondes,
  min(temps_secondes) OVER g AS country_best, avg(temps_secondes) OVER g AS country_mean,
  temps_secondes - min(temps_secondes) OVER g AS gap_to_country_best
FROM ({CLEAN}) WINDOW g AS (PARTITION BY pays, epreuve, nage)
"""

EVENT_TOP3_WITH_TIES = f"""
WITH b AS (SELECT epreuve, nage, athlete_id, min(temps_secondes) AS best_time FROM ({CLEAN}) GROUP BY ALL)
SELECT * FROM (
  SELECT epreuve, nage, athlete_id, best_time, CAST(rank() OVER (PARTITION BY epreuve, nage ORDER BY best_time) AS INTEGER) AS rank
  FROM b
) WHERE rank <= 3
"""

SWIMMER_VERSATILITY = f"""
WITH c AS ({CLEAN}),
p AS (SELECT c.*, row_number() OVER (PARTITION BY competition_id, epreuve, nage ORDER BY temps_secondes, athlete_id) AS position FROM c),
s AS (SELECT athlete_id, nage, avg(position) AS mp FROM p GROUP BY ALL),
b AS (SELECT athlete_id, arg_min(nage, (mp, nage)) AS best_stroke FROM s GROUP BY athlete_id),
a AS (
  SELECT athlete_id, min(nom) AS nom, count(DISTINCT (epreuve, nage)) AS events, count(DISTINCT nage) AS strokes,
    count(*) AS results, avg(position) AS mean_position
  FROM p GROUP BY athlete_id HAVING count(*) >= 5
)
SELECT a.athlete_id, nom, events, strokes, results, mean_position, best_stroke, strokes >= 3 AS is_versatile
FROM a JOIN b USING (athlete_id)
"""
