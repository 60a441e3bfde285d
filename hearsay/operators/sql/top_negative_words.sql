-- uses: word_counts
SELECT word, n FROM word_counts WHERE polarity = 'negative' AND place <= 5
