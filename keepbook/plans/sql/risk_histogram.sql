-- uses: priced_book
SELECT bins, bucket_sort,
       (100 * bucket_sort // bins) || '-' || (100 * (bucket_sort + 1) // bins) || '%' AS bucket,
       count(*) AS accounts, sum(arr) AS arr
FROM (SELECT *, greatest(ceil(p * bins) - 1, 0)::INT AS bucket_sort
      FROM (SELECT p, arr, unnest([5, 20, 50]) AS bins FROM priced_book))
GROUP BY bins, bucket_sort
