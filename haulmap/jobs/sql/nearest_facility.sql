-- uses: legs
SELECT leg, origin, destination, cost FROM legs
