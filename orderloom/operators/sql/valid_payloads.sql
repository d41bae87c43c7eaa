-- The successful responses without a fault.
SELECT * FROM checked_payloads WHERE reason IS NULL
