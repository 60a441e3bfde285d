-- uses: window_preview
SELECT campaign_id, window_start, window_end,
       string_agg(text || strftime(timezone('UTC', window_end), '-%Y-%m-%d-%H:%M:%S/////'), '' ORDER BY rank) AS preview
FROM window_preview
GROUP BY campaign_id, window_start, window_end
