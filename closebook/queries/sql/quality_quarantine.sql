SELECT * EXCLUDE (sound) FROM every_verdict WHERE NOT sound
