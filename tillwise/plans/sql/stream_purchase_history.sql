-- uses: purchase_history
SELECT * FROM purchase_history WHERE group_summ IS NOT NULL
