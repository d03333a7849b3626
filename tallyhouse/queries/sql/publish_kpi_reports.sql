WITH measured (report, row_count, total_usd) AS (
    SELECT 'kpi_executive_overview', count(*), sum(total_deposits_usd) FROM kpi_executive_overview
    UNION ALL SELECT 'kpi_portfolio_by_country', count(*), sum(deposits_usd) FROM kpi_portfolio_by_country
    UNION ALL SELECT 'kpi_churn_distribution', count(*), sum(deposits_usd) FROM kpi_churn_distribution
    UNION ALL SELECT 'kpi_channel_volume', count(*), sum(volume_usd) FROM kpi_channel_volume
    UNION ALL SELECT 'kpi_fraud_by_reason', count(*), sum(total_exposure_usd) FROM kpi_fraud_by_reason
    UNION ALL SELECT 'kpi_loan_quality', count(*), sum(principal_usd) FROM kpi_loan_quality
    UNION ALL SELECT 'kpi_npl_rate', count(*), sum(total_portfolio_usd) FROM kpi_npl_rate
    UNION ALL SELECT 'kpi_support_resolution', count(*), NULL FROM kpi_support_resolution
    UNION ALL SELECT 'kpi_digital_adoption', count(*), NULL FROM kpi_digital_adoption
    UNION ALL SELECT 'kpi_high_value_at_risk', count(*), sum(total_deposits_usd) FROM kpi_high_value_at_risk
)
SELECT * REPLACE (CAST(total_usd AS BIGINT) AS total_usd) FROM measured
