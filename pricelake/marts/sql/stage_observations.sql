-- uses: cleaned_bronze
SELECT * EXCLUDE (raw) FROM cleaned_bronze
