SELECT * FROM $request_rate_backfill
