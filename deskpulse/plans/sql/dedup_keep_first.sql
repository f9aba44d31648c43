-- uses: firsts
SELECT sys_id, load_seq, number FROM firsts
