WITH listings AS (
    SELECT *, [item_name, brand, unit, price_raw, note] AS cells,
           lag(cells, 1, cells) OVER (PARTITION BY item_id ORDER BY version_no) AS previous
    FROM listed_items
)
SELECT item_id, item_name, brand, unit, price_raw, note, min(version_no) OVER item AS first_version,
       version_no AS last_version, version_no = (SELECT max(version_no) FROM price_lists) AS active,
       count(*) FILTER (cells IS DISTINCT FROM previous) OVER item AS update_count
FROM listings WINDOW item AS (PARTITION BY item_id)
QUALIFY version_no = max(version_no) OVER item
