SELECT split, pos, x, y FROM normalised WHERE k = 32
