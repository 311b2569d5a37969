-- uses: questionnaire_daily_etl
SELECT * FROM questionnaire_daily_etl
