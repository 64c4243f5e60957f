SELECT session_id, geo_country_new, geo_city_new FROM $bucketed_history
