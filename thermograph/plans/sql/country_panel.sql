WITH left_names AS (
    SELECT DISTINCT countryName, array_to_string(list_sort(list_filter(regexp_split_to_array(lower(countryName), '[^\p{L}\p{M}\p{Nd}]+'),
        lambda w: w NOT IN ('', 'of', 'the', 'and'))), ' ') AS words
    FROM country_indicators
), right_names AS (
    SELECT DISTINCT Country, array_to_string(list_sort(list_filter(regexp_split_to_array(lower(Country), '[^\p{L}\p{M}\p{Nd}]+'),
        lambda w: w NOT IN ('', 'of', 'the', 'and'))), ' ') AS words
    FROM country_temps
), pairs AS (
    SELECT countryName, countryName AS Country, 0 AS loose FROM left_names WHERE countryName IN (SELECT Country FROM right_names)
    UNION ALL
    SELECT l.countryName, r.Country, 1 FROM left_names l JOIN right_names r USING (words)
    WHERE words <> '' AND l.countryName NOT IN (SELECT Country FROM right_names WHERE Country IS NOT NULL)
), reported AS (
    SELECT countryName, metricCode, CAST(right(label, 4) AS INT) AS year, statistic
    FROM (UNPIVOT (SELECT * EXCLUDE (empty) FROM country_indicators) ON COLUMNS('yr_.*') INTO NAME label VALUE statistic)
), indicators AS (
    SELECT Country, year,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SP.URB.GROW') AS SP_URB_GROW,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SP.URB.TOTL.IN.ZS') AS SP_URB_TOTL_IN_ZS,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SP.URB.TOTL') AS SP_URB_TOTL,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SP.DYN.TO65.MA.ZS') AS SP_DYN_TO65_MA_ZS,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SP.DYN.TO65.FE.ZS') AS SP_DYN_TO65_FE_ZS,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SP.DYN.IMRT.IN') AS SP_DYN_IMRT_IN,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SP.DYN.AMRT.MA') AS SP_DYN_AMRT_MA,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SP.DYN.AMRT.FE') AS SP_DYN_AMRT_FE,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SP.DYN.LE00.IN') AS SP_DYN_LE00_IN,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SP.DYN.LE00.MA.IN') AS SP_DYN_LE00_MA_IN,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SP.DYN.LE00.FE.IN') AS SP_DYN_LE00_FE_IN,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SP.DYN.CDRT.IN') AS SP_DYN_CDRT_IN,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SP.POP.TOTL') AS SP_POP_TOTL,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SP.POP.TOTL.MA.ZS') AS SP_POP_TOTL_MA_ZS,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SP.POP.TOTL.FE.ZS') AS SP_POP_TOTL_FE_ZS,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SP.POP.GROW') AS SP_POP_GROW,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SP.DYN.TFRT.IN') AS SP_DYN_TFRT_IN,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SP.DYN.CBRT.IN') AS SP_DYN_CBRT_IN,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SH.XPD.PCAP') AS SH_XPD_PCAP,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SH.XPD.TOTL.CD') AS SH_XPD_TOTL_CD,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SH.STA.OW15.ZS') AS SH_STA_OW15_ZS,
    min_by(statistic, (loose, countryName)) FILTER (metricCode = 'SN.ITK.DEFC.ZS') AS SN_ITK_DEFC_ZS
    FROM reported JOIN pairs USING (countryName)
    WHERE metricCode IN ('SP.URB.GROW', 'SP.URB.TOTL.IN.ZS', 'SP.URB.TOTL', 'SP.DYN.TO65.MA.ZS', 'SP.DYN.TO65.FE.ZS', 'SP.DYN.IMRT.IN', 'SP.DYN.AMRT.MA', 'SP.DYN.AMRT.FE', 'SP.DYN.LE00.IN', 'SP.DYN.LE00.MA.IN', 'SP.DYN.LE00.FE.IN', 'SP.DYN.CDRT.IN', 'SP.POP.TOTL', 'SP.POP.TOTL.MA.ZS', 'SP.POP.TOTL.FE.ZS', 'SP.POP.GROW', 'SP.DYN.TFRT.IN', 'SP.DYN.CBRT.IN', 'SH.XPD.PCAP', 'SH.XPD.TOTL.CD', 'SH.STA.OW15.ZS', 'SN.ITK.DEFC.ZS') GROUP BY ALL
), temperatures AS (
    SELECT Country, year(dt) AS year, avg(AverageTemperature) AS temperature
    FROM (SELECT DISTINCT * FROM country_temps WHERE AverageTemperature IS NOT NULL AND dt > DATE '1755-09-01')
    WHERE year(dt) BETWEEN 1960 AND 2015 GROUP BY ALL HAVING count(*) = 12
)
SELECT Country, CAST(year AS INT) AS year, temperature, SP_URB_GROW, SP_URB_TOTL_IN_ZS, SP_URB_TOTL, SP_DYN_TO65_MA_ZS, SP_DYN_TO65_FE_ZS, SP_DYN_IMRT_IN, SP_DYN_AMRT_MA, SP_DYN_AMRT_FE, SP_DYN_LE00_IN, SP_DYN_LE00_MA_IN, SP_DYN_LE00_FE_IN, SP_DYN_CDRT_IN, SP_POP_TOTL, SP_POP_TOTL_MA_ZS, SP_POP_TOTL_FE_ZS, SP_POP_GROW, SP_DYN_TFRT_IN, SP_DYN_CBRT_IN, SH_XPD_PCAP, SH_XPD_TOTL_CD, SH_STA_OW15_ZS, SN_ITK_DEFC_ZS
FROM temperatures FULL JOIN indicators USING (Country, year)
