SELECT file_id, lower(regexp_extract(ltrim(file_name, '.'), '\.([^.]*)$', 1)) AS extension,
       octet_length(file_bytes) AS size_bytes,
       CASE WHEN extension IN ('fasta', 'fastq', 'fna', 'bam', 'vcf') THEN 'bioinformatics'
            WHEN extension IN ('tif', 'tiff', 'geotiff') THEN 'raster'
            WHEN extension IN ('wav', 'mp3', 'flac', 'm4a', 'aac', 'aiff') THEN 'audio'
            WHEN extension IN ('jpg', 'jpeg', 'png', 'bmp', 'gif', 'svg', 'ico') THEN 'image'
            WHEN extension IN ('txt', 'md', 'pdf', 'log', 'csv', 'tsv', 'htm', 'html') THEN 'text'
            ELSE 'other' END AS kind
FROM inbox_files
