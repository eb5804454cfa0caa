-- uses: validated_observations
SELECT DISTINCT
    md5(coalesce(state, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(city, '_dbt_utils_surrogate_key_null_'))
        AS locality_id,
    state,
    city,
    state_name,
    region
FROM validated_observations
LEFT JOIN states USING (state)
