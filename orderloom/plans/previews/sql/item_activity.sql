SELECT call_key, active, is_active FROM item_payloads WHERE is_current
