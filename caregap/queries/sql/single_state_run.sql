-- uses: preparedness_metrics
SELECT * FROM preparedness_metrics WHERE state = 'TX'
