-- Profile rows whose code is exactly 36 characters, repeats kept.
SELECT * FROM place_profiles WHERE length(code) = 36
