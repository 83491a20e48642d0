-- The index changes what is read, never what is found.
-- uses: roster_search
SELECT * FROM roster_search
