SELECT phone_number, date_of_test::DATE AS test_day, max(date_of_test) AS last_test_at,
    arg_max(result, date_of_test) AS last_result, count(*) AS test_count
FROM silver_call_tests
WHERE phone_number IS NOT NULL
GROUP BY ALL
