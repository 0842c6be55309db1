SELECT row_seq, matchup_id,
       coalesce(regexp_full_match(matchup_id, '( *[+-]?[0-9]{1,18} *_){2} *[+-]?[0-9]{1,18} *'), false) AS is_valid,
       if(is_valid, split_part(matchup_id, '_', 1), NULL)::BIGINT AS season,
       if(is_valid, split_part(matchup_id, '_', 2), NULL)::BIGINT AS team1_id,
       if(is_valid, split_part(matchup_id, '_', 3), NULL)::BIGINT AS team2_id
FROM matchup_requests
