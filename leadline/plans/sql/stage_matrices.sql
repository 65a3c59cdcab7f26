-- Seven rows per line, with one column per stage.
SELECT document_number, line_id, measure,
       cells['B'] AS s_b, cells['D'] AS s_d, cells['01'] AS s_01, cells['02'] AS s_02, cells['03'] AS s_03,
       cells['04'] AS s_04, cells['05'] AS s_05, cells['06'] AS s_06, cells['07'] AS s_07, cells['08'] AS s_08,
       cells['09'] AS s_09, cells['09a'] AS s_09a, cells['10'] AS s_10, cells['11'] AS s_11, cells['12'] AS s_12,
       cells['13'] AS s_13, cells['14'] AS s_14, cells['15'] AS s_15, cells['16'] AS s_16, cells['17'] AS s_17,
       cells['18'] AS s_18, cells['19'] AS s_19, cells['20'] AS s_20, cells['21'] AS s_21, cells['22'] AS s_22,
       cells['23'] AS s_23, cells['24'] AS s_24, cells['25'] AS s_25, cells['26'] AS s_26, cells['27'] AS s_27,
       cells['28'] AS s_28, cells['29'] AS s_29, cells['30'] AS s_30, cells['31'] AS s_31, cells['cus'] AS s_cus
FROM (SELECT document_number, line_id, measure, map_from_entries(list((stage_id, cell))) AS cells
      FROM (SELECT document_number, line_id, stage_id,
                   unnest(['method', 'actual_ts', 'target_ts', 'final_ts', 'delay_days', 'status', 'source'])
                       AS measure,
                   unnest([method, actual_ts::DATE::VARCHAR, target_ts::DATE::VARCHAR, final_ts::DATE::VARCHAR,
                           delay_days::VARCHAR, status, source]) AS cell
            FROM stage_timeline)
      GROUP BY ALL)
