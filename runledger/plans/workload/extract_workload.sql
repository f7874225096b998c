-- uses: workload_of_all_languages
SELECT * FROM workload_of_all_languages WHERE query_language IN ('sql', 'xmla')
