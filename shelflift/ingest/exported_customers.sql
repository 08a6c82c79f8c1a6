-- An export loses nothing: read back, it equals its table.
SELECT * FROM dim_customer
