SELECT resource, seq, http_status, if(http_status = 200, 'ok', 'failed') AS route FROM responses
