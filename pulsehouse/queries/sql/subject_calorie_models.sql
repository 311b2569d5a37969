-- The normal equations in exact integers: calories and pulse are counted in hundredths.
-- uses: hourly_dashboard_export
WITH observed AS (
    SELECT subject_id, num_steps::HUGEINT AS s, (avg_heartrate * 100)::HUGEINT AS h,
        (total_calories * 100)::HUGEINT AS c
    FROM hourly_dashboard_export WHERE s + h + c IS NOT NULL
), moments AS (
    SELECT subject_id, count(*) AS n, avg(s) AS mean_s, avg(h) AS mean_h, avg(c) AS mean_c,
        (n * sum(s * s) - sum(s) * sum(s))::DOUBLE AS ss, (n * sum(s * h) - sum(s) * sum(h))::DOUBLE AS sh,
        (n * sum(h * h) - sum(h) * sum(h))::DOUBLE AS hh, (n * sum(s * c) - sum(s) * sum(c))::DOUBLE AS sc,
        (n * sum(h * c) - sum(h) * sum(c))::DOUBLE AS hc
    FROM observed GROUP BY subject_id HAVING count(*) >= 24
), fits AS (
    SELECT subject_id, n, nullif(ss * hh - sh * sh, 0) AS det, (sc * hh - hc * sh) / det AS by_s,
        (hc * ss - sc * sh) / det AS by_h, mean_c - by_s * mean_s - by_h * mean_h AS base
    FROM moments
)
SELECT subject_id, n AS observed_hours, base / 100 AS intercept, by_s / 100 AS per_step, by_h AS per_beat,
    sqrt(avg(pow(c - base - by_s * s - by_h * h, 2))) / 100 AS rmse
FROM fits JOIN observed USING (subject_id)
GROUP BY ALL
