-- The stored quotes, and the new ones from the first accepted file that has each.
WITH lines AS (
    SELECT file_id, fetched_at,
           coalesce(record_date, (make_timestamp(epoch_us(fetched_at)) + INTERVAL 8 HOUR)::DATE) AS record_date,
           unnest([line FOR line IN regexp_split_to_array(body, '\r?\n')
                   IF len(string_split(line, '",')) = 17 AND line[1] != '='][2:]) AS line
    FROM quote_files),
fields AS (
    SELECT *, [nullif(translate(field, '" ', ''), '') FOR field IN string_split(line, '",')] AS f,
           [TRY_CAST(replace(field, ',', '') AS DOUBLE) FOR field IN f] AS n
    FROM lines),
accepted AS (
    SELECT * FROM fields
    QUALIFY bool_and(f[1] IS NOT NULL AND len([
        field FOR field IN f[3:9] || f[11:15]
        IF NOT regexp_full_match(replace(field, ',', ''), '--|[+-]?[0-9]+(\.[0-9]+)?')]) = 0
    ) OVER (PARTITION BY file_id))
SELECT * FROM stock_prices
UNION ALL
SELECT record_date, f[1], f[2], n[3], n[4], n[5], n[6], n[7], n[8], n[9],
       CASE f[10] WHEN '+' THEN 'plus' WHEN '-' THEN 'minus' ELSE f[10] END,
       n[11], n[12], n[13], n[14], n[15], f[16], f[17]
FROM accepted a
WHERE NOT EXISTS (SELECT 1 FROM stock_prices s WHERE s.record_date = a.record_date AND s.stock_code = a.f[1])
QUALIFY rank() OVER (PARTITION BY record_date, f[1] ORDER BY fetched_at, file_id) = 1
