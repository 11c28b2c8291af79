-- Ordered drift pair with the current side scaled (two measurements) and noised (one measurement).
WITH pair AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY collected_at ASC NULLS LAST, specimen_id, ingested_at)
                      <= floor(count(*) OVER () * 0.7::DOUBLE) THEN 'baseline' ELSE 'current' END AS side
  FROM specimens),
u AS (
  SELECT *,
    (('0x' || substr(md5('42:noise1:' || specimen_id || ':' || epoch_us(ingested_at)), 1, 13))::BIGINT + 0.5)
      / 4503599627370496.0 AS u1,
    (('0x' || substr(md5('42:noise2:' || specimen_id || ':' || epoch_us(ingested_at)), 1, 13))::BIGINT + 0.5)
      / 4503599627370496.0 AS u2
  FROM pair)
SELECT specimen_id, ingested_at, side,
  CASE WHEN side = 'current' THEN sepal_length_cm * 1.15::DOUBLE ELSE sepal_length_cm END AS sepal_length_cm,
  CASE WHEN side = 'current' THEN sepal_width_cm + 0.1::DOUBLE * (sqrt(-2 * ln(u1)) * cos(2 * pi() * u2))
       ELSE sepal_width_cm END AS sepal_width_cm,
  petal_length_cm,
  CASE WHEN side = 'current' THEN petal_width_cm * 1.2::DOUBLE ELSE petal_width_cm END AS petal_width_cm,
  target
FROM u
