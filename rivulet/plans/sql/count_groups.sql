SELECT count(DISTINCT "key") AS groups FROM topic_records WHERE "key" IS NOT NULL
