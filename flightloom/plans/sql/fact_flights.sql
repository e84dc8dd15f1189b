-- uses: fact_versions
SELECT * EXCLUDE (loaded_at, is_valid, replaced_at) FROM fact_versions WHERE replaced_at IS NULL AND is_valid
