SELECT image_id, fine_label,
       flatten(list_transform(list_zip(pixels[1:1024], pixels[1025:2048], pixels[2049:3072]),
                              lambda pixel: [pixel[1], pixel[2], pixel[3]])) AS pixels
FROM image_batch
WHERE len(pixels) = 3072 AND list_count(pixels) = 3072 AND list_min(pixels) >= 0 AND list_max(pixels) <= 255
