WITH {star},
labelled AS (
    SELECT CASE WHEN file_date_key = -1 THEN 'Unknown'
                WHEN md BETWEEN '0701' AND '0831' THEN 'Summer break'
                WHEN md BETWEEN '1115' AND '1225' THEN 'Christmas season'
                WHEN md > '1225' OR md <= '0106' THEN 'Winter break' ELSE 'Normal' END AS period
    FROM (SELECT file_date_key,
                 CASE WHEN file_date_key <> -1 THEN lpad(CAST(file_date_key % 10000 AS VARCHAR), 4, '0') END AS md
          FROM fact_evictions)
)
SELECT period, count(*)::BIGINT AS notices,
       (count(*) / CASE period WHEN 'Normal' THEN 7507 WHEN 'Summer break' THEN 1860
                               WHEN 'Christmas season' THEN 1230 WHEN 'Winter break' THEN 360 END)::DOUBLE AS per_day
FROM labelled GROUP BY period
