-- The stored facts with the day of each observed_at.
SELECT *, timezone('Asia/Ho_Chi_Minh', observed_at)::DATE AS observed_on FROM weather_measurements
