"""Analysis plans: each function takes ``(spark, folder)`` -- ``folder`` holding the raw
tables -- and returns the lazy DataFrame answering one question."""
