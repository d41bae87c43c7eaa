SELECT call_key, status, mapped_status FROM order_payloads WHERE is_current
