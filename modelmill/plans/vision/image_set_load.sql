WITH images AS (
    SELECT 'color' AS image_set, split, label, pixels, 3072 AS size,
        ['plane', 'car', 'bird', 'cat', 'deer', 'dog', 'frog', 'horse', 'ship', 'truck'][label + 1]
            AS name
    FROM color_images
    UNION ALL
    SELECT dataset, split, label, pixels, 784, label::VARCHAR FROM gray_images
)
SELECT image_set, split, if(label BETWEEN 0 AND 9, name, 'unlabelled') AS class_name,
    count(*) FILTER (len(pixels) = size) AS n_whole, count(*) - n_whole AS n_broken,
    avg(list_avg(pixels)) FILTER (len(pixels) = size) AS mean_pixel
FROM images
GROUP BY image_set, split, class_name
