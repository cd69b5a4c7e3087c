SELECT unnest(['Transactions', 'Last minute', 'Alerts last hour', 'Latest event']) AS card,
       unnest([format('{:,}', transactions_total), format('{:,}', transactions_last_minute),
               format('{:,}', anomalies_last_hour), coalesce(latest_event_time, 'No events')])
           AS display
FROM $realtime_throughput
