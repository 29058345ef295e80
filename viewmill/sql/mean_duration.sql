(sign(sum(duration)) * ((abs(sum(duration)) * 200 + count(duration)) // (2 * count(duration))))::DOUBLE / 100
