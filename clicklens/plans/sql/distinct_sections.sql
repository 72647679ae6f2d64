SELECT DISTINCT section FROM article_reads
