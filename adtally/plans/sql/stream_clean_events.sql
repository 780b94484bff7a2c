-- uses: clean_prints, clean_clicks, extract_conversions
SELECT 'print' AS kind, id, ds, site, ts, print_id AS ref FROM clean_prints
UNION
SELECT 'click', id, ds, site, ts, print_id FROM clean_clicks
UNION
SELECT 'conversion', id, ds, site, ts, order_id FROM extract_conversions
