-- Each run's newest version.
-- uses: versions
SELECT * FROM versions
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY last_updated_time DESC) = 1
