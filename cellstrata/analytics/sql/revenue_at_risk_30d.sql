SELECT *, if(round(avg_mos_7d, 11) < 2 AND custserv_calls_7d >= 2, 30 * daily_charge_eur, 0) AS revenue_at_risk_eur
FROM (
    SELECT phone_number, activity_day, avg_mos_7d,
        (
            SELECT coalesce(sum(new_calls), 0)::BIGINT FROM support_calls_7d AS support
            WHERE support.phone_number = voice.phone_number AND file_day BETWEEN activity_day - 6 AND activity_day
        ) AS custserv_calls_7d,
        day_charge + eve_charge + night_charge + intl_charge AS daily_charge_eur
    FROM customer_mos_7d AS voice JOIN silver_cdr_customers USING (phone_number)
)
