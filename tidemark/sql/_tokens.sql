token_lists AS (
  SELECT seq, list_filter(
           list_transform(regexp_split_to_array(line, '[ \t\n\f\r\x0B]+'),
                          lambda tok: regexp_replace(tok, '[^A-Za-z0-9_]', '', 'g')),
           lambda w: w <> '') AS toks
  FROM text_lines
),
tokens AS (
  SELECT seq, unnest(toks) AS word, unnest(generate_series(1, len(toks))) AS pos FROM token_lists
)
