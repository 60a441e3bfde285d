-- uses: word_counts
SELECT word, n FROM word_counts WHERE polarity = 'positive' AND place <= 5
