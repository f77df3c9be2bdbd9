(round_even(round((VALUE) * 100, 7), 0) / 100 + 0)
