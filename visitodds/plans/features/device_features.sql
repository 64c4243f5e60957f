SELECT session_id, device_brand_new, device_os_new, pixels, resolution_class FROM $bucketed_history
