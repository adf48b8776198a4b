-- The time column and the forcebreak metric of the hourly table, as stored.
SELECT time_hour, forcebreak AS value FROM hourly_metrics
