SELECT resource, seq, call_key, reason FROM checked_payloads WHERE reason IS NOT NULL
