SELECT session_id, utm_source, utm_medium, utm_campaign, utm_adcontent FROM $bucketed_history
