-- Every distinct raw line stored under itself.
SELECT DISTINCT line AS k, line AS v FROM sensor_lines
