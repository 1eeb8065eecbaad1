-- uses: cells
SELECT * EXCLUDE (absence) FROM cells WHERE absence IS NULL AND value_a IS DISTINCT FROM value_b
