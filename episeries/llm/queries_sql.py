"""Simple DuckDB SQL reference implementations of the corpus queries, used to verify their results in tests."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = (
    "translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TRIMMED_LINE = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"

SIMILAR_DOCUMENTS = f"""
with recursive worded as (
    select doc_id, {_WORDS.format(text=_LOWERED.format(text="text"))} as words from documents
), shingles as materialized (
    select distinct doc_id, array_to_string(words[start + 1:start + 3], ' ') as shingle
    from (select *, unnest(range(greatest(len(words) - 2, 1))) as start from worded where len(words) > 0)
), sizes as materialized (
    select doc_id, count(shingle) as n_shingles from documents left join shingles using (doc_id) group by doc_id
), links as materialized (
    select one, other
    from (select a.doc_id as one, b.doc_id as other, count(*) as common
          from shingles a join shingles b using (shingle) group by all)
    join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)
), reached as (
    select doc_id, doc_id as target from documents
    union select doc_id, other from reached join links on target = one
)
select doc_id, n_shingles, min(target) as component_id, count(*) as component_size
from sizes join reached using (doc_id) group by all
"""

DEDUPLICATED_LINES = f"""
with lines as (
    select doc_id, number, line, {_LOWERED.format(text=_TRIMMED_LINE)} as key
    from (select doc_id, unnest(parts) as line, generate_subscripts(parts, 1) as number
          from (select doc_id, string_split(coalesce(text, ''), chr(10)) as parts from documents))
), frequent as (
    select key, max(doc_id) as keeper from lines where length(key) >= 40 group by key having count(distinct doc_id) >= 5
), judged as (
    select *, coalesce(doc_id != keeper, false) as dropped from lines left join frequent using (key)
)
select doc_id, count(*) as n_lines, count(*) filter (dropped) as n_dropped,
       sha256(coalesce(string_agg(line, chr(10) order by number) filter (not dropped), '')) as kept_sha256
from judged group by doc_id
"""

DEDUPLICATED_PASSAGES = f"""
with words as (
    select doc_id, unnest(parts) as word, generate_subscripts(parts, 1) as position
    from (select doc_id, {_WORDS.format(text="text")} as parts from documents)
), windows as (
    select *, if(count(*) over ahead = 50, md5(string_agg(word, ' ') over ahead), null) as passage
    from words window ahead as (partition by doc_id order by position rows between current row and 49 following)
), repeated as (
    select *, passage is not null and doc_id > min(doc_id) over (partition by passage) as repeats from windows
), covered as (
    select *, bool_or(repeats) over (partition by doc_id order by position rows 49 preceding) as removed from repeated
)
select doc_id, count(word) as n_words, count(*) filter (removed) as n_removed,
       sha256(coalesce(string_agg(word, ' ' order by position) filter (not removed), '')) as kept_sha256
from documents left join covered using (doc_id) group by doc_id
"""
