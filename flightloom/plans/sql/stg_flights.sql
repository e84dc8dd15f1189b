-- uses: publications
SELECT * EXCLUDE (loaded_at, is_valid, replaced_at) FROM publications WHERE replaced_at IS NULL AND is_valid
