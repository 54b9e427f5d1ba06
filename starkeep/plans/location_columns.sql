country, state, city, zip_code, latitude, longitude
