-- uses: known_sites, typed_log
SELECT * FROM typed_log WHERE site IN (FROM known_sites) AND user_agent IS NOT NULL AND robot_word IS NULL
