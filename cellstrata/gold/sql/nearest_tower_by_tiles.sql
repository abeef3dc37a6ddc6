SELECT * FROM nearest_tower
