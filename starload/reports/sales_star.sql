-- Every fact beside the names of its three keys.
SELECT date_sales, id_province, province, latitude, longitude, id_naics, industry, id_seasonal, variant, value
FROM fact_sales
JOIN provinces USING (id_province) JOIN industries USING (id_naics) JOIN variants USING (id_seasonal)
