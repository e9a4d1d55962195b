SELECT pos, x, y FROM normalised WHERE k = 8 AND split = 'validation'
