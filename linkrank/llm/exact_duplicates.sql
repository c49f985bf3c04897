-- For each document: the largest id with the same text but for the case of A-Z, and how many rows share it.
with texts as (
    select doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
    from documents
)
select
    doc_id,
    max(doc_id) over (partition by text) as keep_id,
    count(*) over (partition by text) as group_size,
    doc_id = max(doc_id) over (partition by text) as kept,
    sha256(text) as text_sha256
from texts
