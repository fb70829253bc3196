"""Reference SQL (DuckDB dialect) stating what the jobs return, used to test them.

Each constant is a complete query over views named like the tables (``gene_hits``,
``protein_seqs``, ``cluster_members``, ...). They are written for clarity, not
speed: row-by-row windows over whole contigs and files, which the Spark jobs avoid.
Shared steps are spelled once as common-table fragments.
"""

from __future__ import annotations

# gene-name pattern: {sample}_ctg_{contig}_{1-9 digit gene}
_PAT = r"'(?s)^(.+)_ctg_([^_]+)_([0-9]{1,9})$'"

_KEYED = f"""keyed AS (
    SELECT *, sample || '_ctg_' || contig_id AS sample_contig FROM (
        SELECT *, regexp_extract(target_name, {_PAT}, 1) AS sample,
                  regexp_extract(target_name, {_PAT}, 2) AS contig_id,
                  CAST(regexp_extract(target_name, {_PAT}, 3) AS INTEGER) AS gene_id
        FROM gene_hits
        WHERE regexp_full_match(target_name, '(?s)(.+)_ctg_([^_]+)_([0-9]{{1,9}})')))"""

_GENES = _KEYED + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sample_contig, gene_id
                                 ORDER BY score_full_seq DESC NULLS LAST,
                                          eval_full_seq ASC NULLS LAST, query_name) AS rn,
           min(target_name) OVER (PARTITION BY sample_contig, gene_id) AS min_name,
           count(*) OVER (PARTITION BY sample_contig, gene_id) AS hits
    FROM keyed),
genes AS (
    SELECT sample, sample_contig, gene_id, query_name, score_full_seq, eval_full_seq, min_name, hits
    FROM ranked WHERE rn = 1)"""


def _chained(n: int) -> str:
    return _GENES + f""",
gapped AS (
    SELECT *, gene_id - lag(gene_id) OVER (PARTITION BY sample_contig ORDER BY gene_id) AS gap_before
    FROM genes),
chained AS (
    SELECT *, sum(CASE WHEN gap_before IS NULL OR gap_before > {n} THEN 1 ELSE 0 END)
                  OVER (PARTITION BY sample_contig ORDER BY gene_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain
    FROM gapped)"""


def _cassettes(n: int, m: int) -> str:
    return _chained(n) + f""",
cas AS (
    SELECT sample_contig, chain, any_value(sample) AS sample,
           arg_min(min_name, gene_id) AS full_id,
           count(*) AS n_members,
           min(gene_id) AS first_gene, max(gene_id) AS last_gene,
           list(gene_id ORDER BY gene_id) AS known_gene_ids,
           list(query_name ORDER BY query_name) AS member_names,
           string_agg(query_name, ',' ORDER BY query_name) AS members,
           CAST(greatest(min(gene_id) - {m}, 1) AS INTEGER) AS lo,
           CAST(max(gene_id) + {m} AS INTEGER) AS hi,
           map(list(gene_id), list(query_name)) AS names,
           map(list(gene_id), list(coalesce(CAST(score_full_seq AS VARCHAR), 'nan'))) AS scores,
           map(list(gene_id), list(coalesce(CAST(eval_full_seq AS VARCHAR), 'nan'))) AS evals
    FROM chained GROUP BY sample_contig, chain HAVING count(*) >= 2),
cas_pos AS (
    SELECT *, list_filter(CAST(range(lo, hi + 1) AS INTEGER[]),
                          lambda x: NOT list_contains(known_gene_ids, x)) AS unknown_gene_ids,
           CAST(hi - lo + 1 AS INTEGER) AS span
    FROM cas)"""


def _claims(n: int, m: int) -> str:
    return _cassettes(n, m) + """,
claims AS (
    SELECT sample_contig, full_id, first_gene, pos AS gene_id,
           sample_contig || '_' || lpad(CAST(pos AS VARCHAR),
               CAST(greatest(length(regexp_extract(full_id, '_([0-9]+)$', 1)),
                             length(CAST(pos AS VARCHAR))) AS INTEGER), '0') AS unknown_gene
    FROM (SELECT *, unnest(unknown_gene_ids) AS pos FROM cas_pos)),
cands AS (
    SELECT unknown_gene, full_id AS cassette_representing_gene, gene_id, sample_contig, claims
    FROM (SELECT *, row_number() OVER (PARTITION BY unknown_gene ORDER BY first_gene, full_id) AS rn,
                 count(*) OVER (PARTITION BY unknown_gene) AS claims
          FROM claims) WHERE rn = 1)"""


def _track(field: str) -> str:
    return (f"'__' || array_to_string(list_transform(range(lo, hi + 1), "
            f"lambda p: '(' || coalesce({field}[CAST(p AS INTEGER)], '??') || ')'), '__') || '__'")


BEST_HITS = "WITH " + _GENES + """
SELECT sample_contig, gene_id, query_name, score_full_seq, eval_full_seq FROM genes"""

BUILD_CASSETTES = "WITH " + _cassettes(5, 2) + f"""
SELECT full_id, sample_contig, n_members, known_gene_ids, unknown_gene_ids, span, members,
       {_track('names')} AS architecture,
       {_track('scores')} AS member_scores,
       {_track('evals')} AS members_evals
FROM cas_pos"""

CASSETTES_WITH_MARGIN = "WITH " + _cassettes(3, 1) + """
SELECT full_id, sample_contig, n_members, known_gene_ids, unknown_gene_ids, span, members
FROM cas_pos"""

CLAMPED_CASSETTES = "WITH " + _cassettes(5, 2) + f""",
prot AS (
    SELECT regexp_extract(id, {_PAT}, 1) || '_ctg_' || regexp_extract(id, {_PAT}, 2) AS sample_contig,
           max(CAST(regexp_extract(id, {_PAT}, 3) AS INTEGER)) AS contig_end
    FROM protein_seqs WHERE regexp_full_match(id, '(?s)(.+)_ctg_([^_]+)_([0-9]{{1,9}})')
    GROUP BY 1),
clamped AS (
    SELECT c.*, CASE WHEN p.contig_end IS NULL THEN hi
                     ELSE greatest(least(hi, p.contig_end), last_gene) END AS new_hi
    FROM cas c LEFT JOIN prot p USING (sample_contig))
SELECT full_id, sample_contig, known_gene_ids,
       list_filter(CAST(range(lo, new_hi + 1) AS INTEGER[]),
                   lambda x: NOT list_contains(known_gene_ids, x)) AS unknown_gene_ids,
       CAST(new_hi - lo + 1 AS INTEGER) AS span, new_hi <> hi AS clamped
FROM clamped"""

ASSIGN_CASSETTES = "WITH " + _chained(5) + """
SELECT sample_contig, gene_id, query_name,
       CASE WHEN count(*) OVER (PARTITION BY sample_contig, chain) >= 2
            THEN first_value(min_name) OVER (PARTITION BY sample_contig, chain ORDER BY gene_id) END AS full_id,
       CAST(gap_before AS INTEGER) AS gap_before
FROM chained"""

EXTRACT_CANDIDATE_GENES = "WITH " + _claims(5, 2) + """
SELECT unknown_gene, cassette_representing_gene FROM cands"""

CANDIDATE_GENES_WIDE_MARGIN = "WITH " + _claims(5, 6) + """
SELECT unknown_gene, cassette_representing_gene, claims FROM cands"""

CANDIDATE_FLANKS = "WITH " + _claims(5, 2) + """,
known AS (SELECT c.full_id, k.gene_id, k.query_name
          FROM cas c JOIN chained k ON k.sample_contig = c.sample_contig AND k.chain = c.chain)
SELECT d.unknown_gene, d.cassette_representing_gene, d.gene_id,
       (SELECT k.query_name FROM known k WHERE k.full_id = d.cassette_representing_gene
          AND k.gene_id < d.gene_id ORDER BY k.gene_id DESC LIMIT 1) AS left_profile,
       d.gene_id - (SELECT max(k.gene_id) FROM known k WHERE k.full_id = d.cassette_representing_gene
          AND k.gene_id < d.gene_id) AS left_distance,
       (SELECT k.query_name FROM known k WHERE k.full_id = d.cassette_representing_gene
          AND k.gene_id > d.gene_id ORDER BY k.gene_id LIMIT 1) AS right_profile,
       (SELECT min(k.gene_id) FROM known k WHERE k.full_id = d.cassette_representing_gene
          AND k.gene_id > d.gene_id) - d.gene_id AS right_distance
FROM cands d"""

ARCHITECTURE_COUNTS = "WITH " + _cassettes(5, 2) + """
SELECT members, count(*) AS cassettes, avg(span) AS mean_span, min(full_id) AS example_id
FROM cas_pos GROUP BY members"""

CASSETTE_PROFILE_PAIRS = "WITH " + _cassettes(5, 2) + """,
profs AS (SELECT DISTINCT full_id, sample, unnest(member_names) AS profile FROM cas)
SELECT a.profile AS profile_a, b.profile AS profile_b,
       count(DISTINCT a.full_id) AS cassettes, count(DISTINCT a.sample) AS samples
FROM profs a JOIN profs b ON a.full_id = b.full_id AND a.profile < b.profile
GROUP BY 1, 2"""

SAMPLE_SUMMARY = "WITH " + _claims(5, 2) + """,
g AS (SELECT sample, sum(hits) AS hits, count(*) AS hit_genes, count(DISTINCT sample_contig) AS contigs
      FROM genes GROUP BY sample),
c AS (SELECT sample, count(*) AS cassettes FROM cas GROUP BY sample),
u AS (SELECT regexp_extract(sample_contig, '(?s)^(.*)_ctg_[^_]*$', 1) AS sample,
             count(*) AS unknown_genes FROM cands GROUP BY 1)
SELECT g.sample, CAST(g.hits AS BIGINT) AS hits, g.hit_genes, g.contigs,
       coalesce(c.cassettes, 0) AS cassettes, coalesce(u.unknown_genes, 0) AS unknown_genes
FROM g LEFT JOIN c USING (sample) LEFT JOIN u USING (sample)"""

CONTIG_BOUNDS = "WITH " + _GENES + """
SELECT sample_contig, min(gene_id) AS min_gene_for_contig, max(gene_id) AS max_gene_for_contig,
       count(*) AS hit_genes, CAST(sum(hits) AS BIGINT) AS hits
FROM genes GROUP BY sample_contig"""

WITH_CONTIG_BOUNDS = "WITH " + _GENES + """
SELECT sample_contig, gene_id, query_name,
       min(gene_id) OVER (PARTITION BY sample_contig) AS min_gene_for_contig,
       max(gene_id) OVER (PARTITION BY sample_contig) AS max_gene_for_contig
FROM genes"""

MULTI_HIT_CONTIGS = "WITH " + _GENES + """
SELECT * FROM (SELECT sample_contig, gene_id, query_name,
                      count(*) OVER (PARTITION BY sample_contig) AS genes_on_contig FROM genes)
WHERE genes_on_contig >= 2"""

DROP_LONELY_GENES = "WITH " + _GENES + """
SELECT sample_contig, gene_id, nearest_gap FROM (
    SELECT sample_contig, gene_id,
           CAST(least(gene_id - lag(gene_id) OVER w, lead(gene_id) OVER w - gene_id) AS INTEGER) AS nearest_gap
    FROM genes WINDOW w AS (PARTITION BY sample_contig ORDER BY gene_id))
WHERE nearest_gap <= 5"""

CONTIG_GENE_MAP = "WITH " + _GENES + """
SELECT sample_contig, map(list(gene_id ORDER BY gene_id), list(query_name ORDER BY gene_id)) AS gene_map,
       count(*) AS hit_genes
FROM genes GROUP BY sample_contig"""

BEST_HITS_WITH_TIES = "WITH " + _KEYED + """,
top AS (SELECT DISTINCT sample_contig, gene_id, query_name, score_full_seq FROM (
          SELECT *, max(score_full_seq) OVER (PARTITION BY sample_contig, gene_id) AS best FROM keyed)
        WHERE score_full_seq = best)
SELECT *, count(*) OVER (PARTITION BY sample_contig, gene_id) AS tied FROM top"""

HIT_GENE_KEYS = "WITH " + _KEYED + """
SELECT target_name, query_name, eval_full_seq, score_full_seq, source_file,
       sample_contig, contig_id, gene_id FROM keyed"""

REJECTED_HITS = """
SELECT target_name, query_name, source_file,
       CASE WHEN strpos(target_name, '_ctg_') = 0 THEN 'no_ctg'
            WHEN NOT regexp_matches(target_name, '(?s)_[0-9]{1,9}$') THEN 'bad_gene'
            ELSE 'bad_contig' END AS reason
FROM gene_hits
WHERE NOT regexp_full_match(target_name, '(?s)(.+)_ctg_([^_]+)_([0-9]{1,9})')"""

ARCHIVED_SAMPLE_KEYS = """
SELECT target_name, query_name,
       regexp_extract(target_name, '(?s)^(.+)_ctg_([0-9]+)_([0-9]+)$', 1) AS sample_names,
       'ctg_' || regexp_extract(target_name, '(?s)^(.+)_ctg_([0-9]+)_([0-9]+)$', 2) AS contig_id,
       TRY_CAST(regexp_extract(target_name, '(?s)^(.+)_ctg_([0-9]+)_([0-9]+)$', 3) AS INTEGER) AS gene_id
FROM gene_hits WHERE regexp_full_match(target_name, '(?s)(.+)_ctg_([0-9]+)_([0-9]+)')"""

SIGNIFICANT_HITS = """
SELECT target_name, query_name, query_accession, eval_full_seq, score_full_seq, source_file, loaded_at
FROM gene_hits WHERE eval_full_seq <= 0.001"""

SELECT_PROFILES = """
SELECT target_name, query_name, query_accession, eval_full_seq, score_full_seq, source_file
FROM gene_hits
WHERE query_accession IN (SELECT query_accession FROM profile_picks WHERE list_name = 'filtered')"""

DEDUPLICATE_HITS = """
SELECT target_name, query_name, query_accession, eval_full_seq, score_full_seq, target_description,
       source_file, searched_at, min(loaded_at) AS loaded_at, count(*) AS copies
FROM gene_hits
GROUP BY target_name, target_accession, query_name, query_accession, eval_full_seq, score_full_seq,
         bias_full_seq, e_val_best_dom, score_best_dom, bias_best_dom, exp, reg, clu, ov, env, dom,
         rep, inc, target_description, source_file, searched_at"""

PROFILE_FREQUENCIES = """
SELECT query_name AS gene, count(*) AS count,
       round_even(count(*) / (SELECT count(*) FROM gene_hits), 4) AS fraction
FROM gene_hits GROUP BY query_name"""

PROFILE_SCORE_STATS = """
SELECT query_name AS gene, count(*) AS n_occur,
       round_even(count(*) / (SELECT count(*) FROM gene_hits), 4) AS fraction,
       round_even(avg(score_full_seq), 4) AS pre_mean,
       round_even(stddev_samp(score_full_seq), 4) AS pre_std
FROM gene_hits GROUP BY query_name"""

LATE_FILES = """
SELECT * FROM (
    SELECT source_file, min(searched_at) AS searched_at, min(loaded_at) AS first_loaded,
           max(loaded_at) AS last_loaded, count(*) AS rows,
           (epoch_us(min(loaded_at)) - epoch_us(min(searched_at))) / 3600000000.0 AS delay_hours,
           max(epoch_us(loaded_at) - epoch_us(searched_at)) AS worst
    FROM gene_hits GROUP BY source_file)
WHERE worst > 2 * 86400000000"""

TOP_SAMPLES_PER_PROFILE = "WITH " + _KEYED + """
SELECT query_name, CAST(rank AS INTEGER) AS rank, sample, hits FROM (
    SELECT query_name, sample, count(*) AS hits,
           row_number() OVER (PARTITION BY query_name ORDER BY count(*) DESC, sample) AS rank
    FROM keyed GROUP BY query_name, sample)
WHERE rank <= 3"""

SAMPLE_PROFILE_MATRIX = "WITH " + _GENES + """
SELECT sample, query_name, count(*) AS genes,
       count(*) / sum(count(*)) OVER (PARTITION BY sample) AS share
FROM genes GROUP BY sample, query_name"""

COMPARE_SAMPLES = "WITH " + _GENES.replace(
    "FROM gene_hits", "FROM (SELECT * FROM gene_hits UNION ALL SELECT * FROM long_hits)") + """,
shares AS (
    SELECT sample, query_name, count(*) / sum(count(*)) OVER (PARTITION BY sample) AS share
    FROM genes GROUP BY sample, query_name),
samples AS (SELECT DISTINCT sample FROM shares)
SELECT a.sample AS sample_a, b.sample AS sample_b, count(y.share) AS shared_profiles,
       coalesce(sum(least(x.share, y.share)) FILTER (y.share IS NOT NULL), 0) AS similarity
FROM samples a JOIN samples b ON a.sample < b.sample
JOIN shares x ON x.sample = a.sample
LEFT JOIN shares y ON y.sample = b.sample AND y.query_name = x.query_name
GROUP BY 1, 2"""

CONTIG_LAST_GENE = f"""
SELECT regexp_extract(id, {_PAT}, 1) || '_ctg_' || regexp_extract(id, {_PAT}, 2) AS sample_contig,
       max(CAST(regexp_extract(id, {_PAT}, 3) AS INTEGER)) AS last_gene,
       count(DISTINCT CAST(regexp_extract(id, {_PAT}, 3) AS INTEGER)) AS genes
FROM protein_seqs WHERE regexp_full_match(id, '(?s)(.+)_ctg_([^_]+)_([0-9]{{1,9}})')
GROUP BY 1"""

_ONE_PER_ID = """prot AS (
    SELECT id, arg_min(description, (sequence, description)) AS description,
           min(sequence) AS sequence
    FROM protein_seqs GROUP BY id),
ann AS (
    SELECT *, CAST(length(sequence) AS INTEGER) AS seq_length,
           regexp_extract(regexp_extract(CASE WHEN description = '' THEN id ELSE id || ' ' || description END,
                                         '(?s)([^_]*)$', 1), '(?s)^[^ ]* (.*)$', 1) AS annotation
    FROM prot),
mem AS (SELECT DISTINCT rep_id, member_id FROM cluster_members),
sizes AS (SELECT rep_id, count(*) AS cluster_size FROM cluster_members GROUP BY rep_id)"""

FASTA_ANNOTATIONS = """
SELECT DISTINCT id, description AS full_description,
       regexp_extract(regexp_extract(CASE WHEN description = '' THEN id ELSE id || ' ' || description END,
                                     '(?s)([^_]*)$', 1), '(?s)^[^ ]* (.*)$', 1) AS annotation
FROM protein_seqs"""

PULL_SEQUENCES = """
SELECT DISTINCT l.list_name, p.id, p.description, CAST(length(p.sequence) AS INTEGER) AS seq_length, p.sequence
FROM pick_lists l JOIN protein_seqs p ON l.gene_name = p.id"""

PICK_LIST_MISSES = """
SELECT list_name, gene_name,
       EXISTS (SELECT 1 FROM protein_seqs p
               WHERE lower(regexp_replace(p.id, '^\\s+|\\s+$', '', 'g'))
                   = lower(regexp_replace(l.gene_name, '^\\s+|\\s+$', '', 'g'))) AS near_match,
       count(*) AS entries
FROM pick_lists l
WHERE gene_name NOT IN (SELECT id FROM protein_seqs)
GROUP BY list_name, gene_name"""

DUPLICATE_PROTEIN_IDS = """
SELECT id, count(*) AS copies, count(DISTINCT sequence) AS distinct_sequences,
       count(DISTINCT (description, sequence)) = 1 AS consistent
FROM protein_seqs GROUP BY id HAVING count(*) > 1"""

IDENTICAL_SEQUENCE_GROUPS = """
SELECT min(id) AS rep_id, count(DISTINCT id) AS ids, CAST(length(res) AS INTEGER) AS seq_length
FROM (SELECT id, CASE WHEN suffix(sequence, '*') THEN sequence[1:-2] ELSE sequence END AS res
      FROM protein_seqs)
WHERE res <> '' GROUP BY res"""

EXPORT_FASTA = """
WITH recs AS (SELECT DISTINCT id, description, sequence FROM protein_seqs)
SELECT id, description, sequence, 1 AS line_no,
       '>' || CASE WHEN description = '' THEN id ELSE id || ' ' || description END AS line
FROM recs
UNION ALL
SELECT id, description, sequence, CAST(i + 2 AS INTEGER) AS line_no, substr(sequence, i * 60 + 1, 60) AS line
FROM (SELECT *, unnest(range(0, CAST(ceil(length(sequence) / 60.0) AS BIGINT))) AS i FROM recs)"""

CLUSTER_SIZES = """
SELECT rep_id, count(*) AS cluster_size FROM cluster_members GROUP BY rep_id"""

BIG_CLUSTERS = """
SELECT DISTINCT m.rep_id, m.member_id, s.cluster_size
FROM cluster_members m
JOIN (SELECT rep_id, count(*) AS cluster_size FROM cluster_members GROUP BY rep_id) s USING (rep_id)
WHERE s.cluster_size >= 10"""

CLUSTER_OVERVIEW = """
SELECT count(*) AS clusters, CAST(coalesce(sum(n), 0) AS BIGINT) AS members,
       count(*) FILTER (WHERE n >= 10) AS kept_clusters,
       CAST(coalesce(sum(n) FILTER (WHERE n >= 10), 0) AS BIGINT) AS kept_members,
       max(n) AS largest, count(*) FILTER (WHERE n = 1) AS singletons
FROM (SELECT rep_id, count(*) AS n FROM cluster_members GROUP BY rep_id)"""

CLUSTER_RANKING = """
SELECT rep_id, cluster_size, row_number() OVER (ORDER BY cluster_size DESC, rep_id) AS size_rank
FROM (SELECT rep_id, count(*) AS cluster_size FROM cluster_members GROUP BY rep_id)"""

CLUSTER_REPRESENTATIVES = "WITH " + _ONE_PER_ID + """
SELECT s.rep_id, s.cluster_size, a.description, a.seq_length, a.sequence
FROM sizes s JOIN ann a ON a.id = s.rep_id WHERE s.cluster_size >= 10"""

_ANNOTATION_FREQ = """annf AS (
    SELECT rep_id, sum(n) AS annotated,
           string_agg(annotation || ' (' || CAST(round_even(n / tot, 3) AS VARCHAR) || ')', ', '
                      ORDER BY n DESC, annotation) AS members_annotations_freq
    FROM (SELECT rep_id, annotation, count(*) AS n,
                 sum(count(*)) OVER (PARTITION BY rep_id) AS tot
          FROM mem JOIN ann ON ann.id = mem.member_id GROUP BY rep_id, annotation)
    GROUP BY rep_id)"""

ANNOTATION_FREQUENCIES = "WITH " + _ONE_PER_ID + ", " + _ANNOTATION_FREQ + """
SELECT rep_id, CAST(annotated AS BIGINT) AS annotated, members_annotations_freq FROM annf"""

_NEIGHBOURS = """nbr AS (
    SELECT rep_id, profile, count(*) AS members
    FROM (SELECT DISTINCT mem.rep_id, mem.member_id, unnest(cas.member_names) AS profile
          FROM mem JOIN cands ON cands.unknown_gene = mem.member_id
                   JOIN cas ON cas.full_id = cands.cassette_representing_gene)
    GROUP BY rep_id, profile)"""

NEIGHBOUR_FREQUENCIES = "WITH " + _claims(5, 2) + ", " + _ONE_PER_ID + ", " + _NEIGHBOURS + """
SELECT rep_id, profile, members, cluster_size, round_even(members / cluster_size, 3) AS share
FROM nbr JOIN sizes USING (rep_id)"""

CLUSTER_PROFILES = "WITH " + _claims(5, 2) + ", " + _ONE_PER_ID + ", " + _ANNOTATION_FREQ + ", " + _NEIGHBOURS + """,
nbr_text AS (
    SELECT rep_id, string_agg(profile || '; ' || members || '; '
                              || CAST(round_even(members / cluster_size, 3) AS VARCHAR), ', '
                              ORDER BY members DESC, profile) AS members_ResFam_neighbours
    FROM nbr JOIN sizes USING (rep_id) GROUP BY rep_id)
SELECT s.rep_id, a.annotation AS description, s.cluster_size,
       coalesce(f.members_annotations_freq, '') AS members_annotations_freq,
       coalesce(t.members_ResFam_neighbours, '') AS members_ResFam_neighbours,
       a.seq_length AS rep_seq_length
FROM sizes s JOIN ann a ON a.id = s.rep_id
LEFT JOIN annf f ON f.rep_id = s.rep_id LEFT JOIN nbr_text t ON t.rep_id = s.rep_id
WHERE s.cluster_size >= 10"""

MEMBER_REPORT = "WITH " + _claims(5, 2) + ", " + _ONE_PER_ID + """
SELECT mem.rep_id, mem.member_id, ann.annotation AS description, ann.seq_length, ann.sequence,
       cands.cassette_representing_gene, cas.members,
       '__' || array_to_string(list_transform(range(cas.lo, cas.hi + 1),
           lambda p: '(' || coalesce(cas.names[CAST(p AS INTEGER)], '??') || ')'), '__') || '__' AS architecture
FROM mem JOIN ann ON ann.id = mem.member_id
JOIN cands ON cands.unknown_gene = mem.member_id
JOIN cas ON cas.full_id = cands.cassette_representing_gene"""

CANDIDATE_SEQUENCES = "WITH " + _claims(5, 2) + """
SELECT DISTINCT p.id, p.description, p.sequence, CAST(length(p.sequence) AS INTEGER) AS seq_length,
       c.cassette_representing_gene
FROM protein_seqs p JOIN cands c ON c.unknown_gene = p.id"""

_HIT_LINE_CHECKS = r"""lines AS (
    SELECT DISTINCT file_name, line_no, line,
           regexp_replace(line, '^\s+|\s+$', '', 'g') AS t
    FROM hit_lines),
split AS (
    SELECT *, CASE WHEN starts_with(line, '#') THEN 'comment' WHEN t = '' THEN 'blank' ELSE 'data' END AS kind,
           regexp_split_to_array(t, '\s+') AS f
    FROM lines),
checked AS (
    SELECT *, kind = 'data' AND (
              len(f) < 18
              OR NOT list_bool_and(list_transform(f[5:11], lambda x: regexp_full_match(x,
                     '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[+-]?(?i:inf|infinity|nan)')))
              OR NOT list_bool_and(list_transform(f[12:18], lambda x: regexp_full_match(x, '[+-]?[0-9]+')))
           ) AS bad
    FROM split),
report AS (
    SELECT file_name, count(*) FILTER (WHERE kind = 'data') AS data_lines,
           count(*) FILTER (WHERE bad) AS bad_lines,
           count(*) FILTER (WHERE kind = 'comment') AS comment_lines,
           CASE WHEN NOT suffix(file_name, '.tbl') THEN 'ignored'
                WHEN count(*) FILTER (WHERE kind = 'data') = 0 THEN 'empty'
                WHEN count(*) FILTER (WHERE bad) > 0 THEN 'broken' ELSE 'loaded' END AS status
    FROM checked GROUP BY file_name)"""

HIT_FILE_REPORT = "WITH " + _HIT_LINE_CHECKS + """
SELECT * FROM report"""

LOAD_HIT_FILES = "WITH " + _HIT_LINE_CHECKS + r"""
SELECT c.file_name, c.line_no, f[1] AS target_name, f[2] AS target_accession, f[3] AS query_name,
       f[4] AS query_accession,
       CAST(f[5] AS DOUBLE) AS eval_full_seq, CAST(f[6] AS DOUBLE) AS score_full_seq,
       CAST(f[7] AS DOUBLE) AS bias_full_seq, CAST(f[8] AS DOUBLE) AS e_val_best_dom,
       CAST(f[9] AS DOUBLE) AS score_best_dom, CAST(f[10] AS DOUBLE) AS bias_best_dom,
       CAST(f[11] AS DOUBLE) AS exp, CAST(f[12] AS INTEGER) AS reg, CAST(f[13] AS INTEGER) AS clu,
       CAST(f[14] AS INTEGER) AS ov, CAST(f[15] AS INTEGER) AS env, CAST(f[16] AS INTEGER) AS dom,
       CAST(f[17] AS INTEGER) AS rep, CAST(f[18] AS INTEGER) AS inc,
       array_to_string(f[19:], ' ') AS target_description
FROM checked c JOIN report r USING (file_name)
WHERE r.status = 'loaded' AND c.kind = 'data'"""

LOAD_FASTA_FILES = r"""
WITH lines AS (
    SELECT DISTINCT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM fasta_lines),
owned AS (
    SELECT *, max(CASE WHEN starts_with(line, '>') THEN line_no END)
                  OVER (PARTITION BY file_name ORDER BY line_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS header_line
    FROM lines),
heads AS (SELECT file_name, header_line, substr(line, 2) AS h FROM owned WHERE line_no = header_line),
body AS (SELECT file_name, header_line,
                regexp_replace(string_agg(line, '' ORDER BY line_no), '\s+', '', 'g') AS sequence
         FROM owned WHERE line_no <> header_line AND header_line IS NOT NULL
         GROUP BY file_name, header_line)
SELECT file_name, CAST(header_line AS INTEGER) AS header_line,
       regexp_extract(h, '^(\S*)', 1) AS id,
       regexp_replace(regexp_extract(h, '(?s)^(\S*)(\s(.*))?$', 3), '^\s+|\s+$', '', 'g') AS description,
       CAST(length(coalesce(sequence, '')) AS INTEGER) AS seq_length,
       coalesce(sequence, '') AS sequence
FROM heads LEFT JOIN body USING (file_name, header_line)"""

REFERENCE_SQL = {
    "best_hits": BEST_HITS,
    "build_cassettes": BUILD_CASSETTES,
    "cassettes_with_margin": CASSETTES_WITH_MARGIN,
    "clamped_cassettes": CLAMPED_CASSETTES,
    "assign_cassettes": ASSIGN_CASSETTES,
    "extract_candidate_genes": EXTRACT_CANDIDATE_GENES,
    "candidate_genes_wide_margin": CANDIDATE_GENES_WIDE_MARGIN,
    "candidate_flanks": CANDIDATE_FLANKS,
    "architecture_counts": ARCHITECTURE_COUNTS,
    "cassette_profile_pairs": CASSETTE_PROFILE_PAIRS,
    "sample_summary": SAMPLE_SUMMARY,
    "contig_bounds": CONTIG_BOUNDS,
    "with_contig_bounds": WITH_CONTIG_BOUNDS,
    "multi_hit_contigs": MULTI_HIT_CONTIGS,
    "drop_lonely_genes": DROP_LONELY_GENES,
    "contig_gene_map": CONTIG_GENE_MAP,
    "best_hits_with_ties": BEST_HITS_WITH_TIES,
    "hit_gene_keys": HIT_GENE_KEYS,
    "rejected_hits": REJECTED_HITS,
    "archived_sample_keys": ARCHIVED_SAMPLE_KEYS,
    "significant_hits": SIGNIFICANT_HITS,
    "select_profiles": SELECT_PROFILES,
    "deduplicate_hits": DEDUPLICATE_HITS,
    "profile_frequencies": PROFILE_FREQUENCIES,
    "profile_score_stats": PROFILE_SCORE_STATS,
    "late_files": LATE_FILES,
    "top_samples_per_profile": TOP_SAMPLES_PER_PROFILE,
    "sample_profile_matrix": SAMPLE_PROFILE_MATRIX,
    "compare_samples": COMPARE_SAMPLES,
    "contig_last_gene": CONTIG_LAST_GENE,
    "fasta_annotations": FASTA_ANNOTATIONS,
    "pull_sequences": PULL_SEQUENCES,
    "pick_list_misses": PICK_LIST_MISSES,
    "duplicate_protein_ids": DUPLICATE_PROTEIN_IDS,
    "identical_sequence_groups": IDENTICAL_SEQUENCE_GROUPS,
    "export_fasta": EXPORT_FASTA,
    "cluster_sizes": CLUSTER_SIZES,
    "big_clusters": BIG_CLUSTERS,
    "cluster_overview": CLUSTER_OVERVIEW,
    "cluster_ranking": CLUSTER_RANKING,
    "cluster_representatives": CLUSTER_REPRESENTATIVES,
    "annotation_frequencies": ANNOTATION_FREQUENCIES,
    "neighbour_frequencies": NEIGHBOUR_FREQUENCIES,
    "cluster_profiles": CLUSTER_PROFILES,
    "member_report": MEMBER_REPORT,
    "candidate_sequences": CANDIDATE_SEQUENCES,
    "hit_file_report": HIT_FILE_REPORT,
    "load_hit_files": LOAD_HIT_FILES,
    "load_fasta_files": LOAD_FASTA_FILES,
}
