SELECT ride_id + 1 AS value FROM ride_events
