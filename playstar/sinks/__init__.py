"""Writers: staging appends, dimension replace/append, fact upsert, typed loads, resets."""
