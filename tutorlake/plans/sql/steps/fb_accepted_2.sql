fb_accepted AS (SELECT * FROM fb_checked WHERE feedback_time IS NOT NULL AND ingestion_time IS NOT NULL
                                             AND secs BETWEEN 0 AND 172800)
