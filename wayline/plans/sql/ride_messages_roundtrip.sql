SELECT ride_id, is_start, start_time, end_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id FROM ride_events WHERE end_lon IS NOT NULL AND end_lat IS NOT NULL AND passenger_cnt IS NOT NULL
