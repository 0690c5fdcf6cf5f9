-- Due quarter, filing season and late balance sheets per load date.
SELECT load_date,
       (year(load_date) - 1911 - (quarter(load_date) = 1)::INTEGER)::INTEGER AS due_year,
       ((quarter(load_date) + 2) % 4 + 1)::INTEGER AS due_quarter,
       (year(load_date) - 1911)::INTEGER AS season_year,
       CASE WHEN strftime(load_date, '%m-%d') BETWEEN '04-01' AND '05-15' THEN 1
            WHEN strftime(load_date, '%m-%d') BETWEEN '08-15' AND '11-14' THEN 3
            WHEN strftime(load_date, '%m-%d') >= '11-15' THEN 4
            ELSE 2 END AS season,
       count(*) AS n_rows,
       count(*) FILTER ((year + 1911) * 4 + quarter < year(load_date) * 4 + quarter(load_date) - 1) AS n_late
FROM (SELECT *, (make_timestamp(epoch_us(created_at)) + INTERVAL 8 HOUR)::DATE AS load_date FROM balance_sheet)
GROUP BY load_date
