-- uses: clean_prints, clean_clicks
SELECT p.*, epoch_ms(c.ts) - epoch_ms(p.ts) AS delay_ms
FROM (SELECT row_number() OVER () AS print_row, * FROM clean_prints) p
LEFT JOIN clean_clicks c
    ON c.site = p.site AND c.print_id = p.print_id AND (c.user_id IS NULL OR c.user_id = p.user_id)
