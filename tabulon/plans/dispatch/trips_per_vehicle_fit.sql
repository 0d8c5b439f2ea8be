SELECT region, count(*) AS n_points,
       if(count(DISTINCT vehicles) > 1, regr_slope(trips, vehicles), NULL) AS slope,
       if(count(DISTINCT vehicles) > 1, regr_intercept(trips, vehicles), NULL) AS intercept,
       if(count(DISTINCT vehicles) > 1 AND count(DISTINCT trips) > 1, corr(trips, vehicles) ** 2, NULL) AS r_squared
FROM dispatch
WHERE region IS NOT NULL AND vehicles IS NOT NULL AND trips IS NOT NULL
GROUP BY region
